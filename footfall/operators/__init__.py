"""Reusable DataFrame operators: relational building blocks, data-quality checks, sketches and graphs."""
