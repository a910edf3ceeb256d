"""The transaction ledger: loading, labelling, reports and models."""
