SELECT continent, country FROM geo
