"""Network analysis of stations connected by trips or by geographic proximity."""
