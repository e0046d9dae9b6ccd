"""Statistical models based on customer age, city and salary."""
