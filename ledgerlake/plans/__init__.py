"""The warehouse jobs: silver, gold, quality, audits, merges, ledger, quotes and refresh runs."""
