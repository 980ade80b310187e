"""Relational building blocks of the jobs, each a DataFrame-to-DataFrame function."""
