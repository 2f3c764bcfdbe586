"""Keeping results up to date as rows arrive: streams and incremental merges."""
