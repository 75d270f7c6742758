"""Operators that prepare text and vector tables for training language models."""
