"""Tests for the corpus operators. All texts, chats, pages and records are synthetic."""
