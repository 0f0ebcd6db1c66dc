"""CLI subcommands. Each function's parameters define its command-line arguments."""
