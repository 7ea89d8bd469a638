"""Tests for the corpus operators. All texts, chats and archives are synthetic."""
