SELECT * FROM line_rain
