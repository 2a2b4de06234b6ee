"""Column expressions shared by the jobs: clock parsing, pitch geometry,
position groups and text folding."""
