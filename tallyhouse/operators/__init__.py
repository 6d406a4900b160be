"""Generic operators with no business logic. All return exact results even under heavy key skew."""
