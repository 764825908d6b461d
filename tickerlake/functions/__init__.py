"""Scalar column functions: exact decimal arithmetic and text helpers."""
