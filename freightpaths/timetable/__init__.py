"""Date-level analyses of the flight schedule, which the guide itself aggregates to one average per lane."""
