"""Tests for the library. All people, cards and numbers in them are synthetic."""
