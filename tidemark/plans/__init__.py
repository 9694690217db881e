"""The order model: validated feeds, silver state and history, gold star schema, reports."""
