"""Column expressions shared by the jobs: time handling, hashing and text layout."""
