"""The film pipeline and its reports, composed from ``kiln.operators`` and ``kiln.functions``."""
