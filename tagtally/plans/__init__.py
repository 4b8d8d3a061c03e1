"""Jobs that wire operators into complete runs."""
