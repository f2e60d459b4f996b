"""Column expressions shared by the jobs: safe arithmetic, ids and calendars."""
