"""Reusable relational operators: ranking, growth, dimension joins."""
