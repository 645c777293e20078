"""Core warehouse pipeline: bronze, silver and gold tables, the customer profile and refresh jobs."""
