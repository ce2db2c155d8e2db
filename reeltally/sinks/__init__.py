"""Output sinks that let jobs be safely interrupted, resumed and rerun."""
