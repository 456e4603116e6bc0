SELECT * FROM battery
