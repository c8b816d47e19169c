SELECT * FROM {{abandonment}}
