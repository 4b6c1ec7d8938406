"""Car fuel efficiency prediction."""
