"""Restaurant loyalty: spend, visits, favourite items and member points."""
