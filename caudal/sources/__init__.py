"""Readers for the stored ledger, the product catalogue and landed movement lines."""
