"""Jobs that derive leg and employee rosters from the stored messages."""
