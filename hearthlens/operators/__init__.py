"""Generic DataFrame operators that do not depend on the survey's question codes."""
