"""Readers and writers: bronze tables, broker records, change envelopes, bars, sinks and table setup."""
