"""Column expressions shared by the jobs: calendar parts, money and names."""
