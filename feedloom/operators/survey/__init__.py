"""Scoring, feedback generation and analytics for survey submissions."""
