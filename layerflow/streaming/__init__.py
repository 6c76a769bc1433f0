"""Structured Streaming readers, sinks and stateful operators.

Every streaming job here runs with ``trigger(availableNow=True)``: it processes
what has arrived, stops, and resumes from its checkpoint on the next run.
Composed jobs wait for their queries and raise their failures.
"""
