"""The film catalogue built from the generic operators, and the jobs and
reports that data teams run on it."""
