"""See the package docstring of ledgerline."""
