"""Readers for tables, tree snapshots, remote listings, text lines, exported files and stream replays."""
