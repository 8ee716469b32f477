"""Structured Streaming versions of the trip and weather jobs.

Sources are folders of files that keep receiving new files (trip export lines,
weather and rain report lines). Every query keeps its progress and state in a
checkpoint folder, so a stopped query resumes where it left off without losing
or repeating rows.
"""
