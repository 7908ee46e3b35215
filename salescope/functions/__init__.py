"""Column expressions shared by the jobs: revenue, profit, delivery days, calendar labels."""
