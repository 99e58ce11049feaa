"""Readers, writers and live-feed helpers for the fleet tables."""
