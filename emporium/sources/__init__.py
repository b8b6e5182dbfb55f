"""Where tables come from and where they go: raw tables, lake, landing, bronze."""
