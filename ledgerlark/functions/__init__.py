"""Column expressions shared by the jobs: the run clock and money arithmetic."""
