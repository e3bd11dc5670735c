"""Ready-to-run queries: each reads the tables below a root folder and returns
the DataFrame of one report or job result."""
