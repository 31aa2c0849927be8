"""Table-level jobs: Silver cleaning, the Gold star schema, and the queries on top."""
