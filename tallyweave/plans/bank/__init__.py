"""The head office's ledger: an opening snapshot merged with daily movement files."""
