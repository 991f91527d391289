"""Where data comes from and goes to: export folders, workbooks, stored tables and sinks."""
