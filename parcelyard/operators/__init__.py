"""Domain-agnostic DataFrame operators. Each is designed to handle data skew, where one key holds most of the rows."""
