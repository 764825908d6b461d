"""Sources: stored and landed tables, member-list pages and profile payloads."""
