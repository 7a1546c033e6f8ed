"""Jobs: each reads the lake's tables from a folder, runs operators, writes
what the job must store, and returns its result as a DataFrame."""
