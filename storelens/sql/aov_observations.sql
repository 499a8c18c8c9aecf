SELECT region, aov FROM star90
