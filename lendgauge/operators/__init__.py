"""Analytics implemented as DataFrame transformations parameterised by column name."""
