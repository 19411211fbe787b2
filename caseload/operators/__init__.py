"""Domain-agnostic DataFrame operators: joins, reshaping, versioning and graph algorithms."""
