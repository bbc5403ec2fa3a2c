"""Reusable relational building blocks: latest row per key, top-k, role joins."""
