"""Models for imputing missing vehicle data and detecting anomalous deliveries."""
