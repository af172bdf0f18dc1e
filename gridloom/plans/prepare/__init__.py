"""Jobs that build model inputs from case definitions and profiles."""
