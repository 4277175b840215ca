"""DataFrame operators: tokenizing, counting, ranking and report layout."""
