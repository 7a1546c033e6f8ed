"""Reading the lake's tables and landing files, and storing results."""
