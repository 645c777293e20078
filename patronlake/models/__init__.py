"""Customer behaviour models: churn prediction, spend forecasting, clustering and lookalikes."""
