SELECT * FROM with_speed
