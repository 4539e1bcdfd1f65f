"""Usage examples, one per building block, for contributors adding a new provider.

Each example applies a single operation to a full release in an input directory, to show its effect
in isolation from the other load steps. Run them like any job: ``locuslake run <name>``.
"""
