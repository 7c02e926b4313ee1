"""Cleaning, validation, reconciliation and analysis of product feeds."""
