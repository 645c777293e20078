"""Landing zone: validate and load delivered CSV files as raw text lines.

Each line is a row with the columns feed, file_name, line_no and line. Line 1 of a file is its header.
Unlike the strict bronze load, malformed input is reported or quarantined instead of failing the job.
"""
