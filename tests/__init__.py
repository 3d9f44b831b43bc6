"""Test suite for lapsewatch."""
