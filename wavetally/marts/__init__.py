"""Jobs that build, update and report on stored tables."""
