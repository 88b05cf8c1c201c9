sign($value) * ((abs($value) + 180) // 360) / 10
