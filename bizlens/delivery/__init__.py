"""Food delivery: order cleaning, runner metrics, toppings and revenue."""
