"""Tests for the corpus operators. All texts, pages, addresses and insults are synthetic."""
