"""Minimal raw input files. The data is synthetic; each line exercises one rule."""

FILES = {
    "country_lookup": """\
country,country_code_2_digit,country_code_3_digit,continent,population
Austria,AT,AUT,Europe,100
Belgium,BE,BEL,Europe,200
United Kingdom,GB,GBR,Europe,300
""",
    # The header intentionally differs from the schema: an explicit schema is applied by position.
    "cases_deaths": """\
area,code,continent,population,indicator,count,date,rate_14_day,source
Austria,AUT,Europe,101,confirmed cases,5,2020-10-25,1.5,src1
Austria,AUT,Europe,101,confirmed cases,7,2020-10-25,1.5,src1
Austria,AUT,Europe,101,deaths,1,2020-10-25,0.1,src1
United Kingdom,GBR,Europe,301,confirmed cases,12.0,2020-10-25,,src1
United Kingdom,GBR,Europe,301,deaths,2,2020-10-25,,src2
Atlantis,ATL,Europe,9,tests,4,2020-10-26,,src1
Europe (total),,Europe,999,confirmed cases,50,2020-10-25,,src1
Kenya,KEN,Africa,50,confirmed cases,3,2020-10-25,,src1
""",
    "hospital_admissions": """\
country,indicator,date,year_week,value,source,url
Austria,Daily hospital occupancy,2020-03-02,2020-W10,10.5,s,u
Austria,Daily ICU occupancy,2020-03-02,2020-W10,2.0,s,u
Austria,Weekly new hospital admissions per 100k,2020-03-08,2020-W10,4.5,s,u
Austria,Weekly new ICU admissions per 100k,2020-03-08,2020-W10,0.5,s,u
Belgium,Weekly new hospital admissions per 100k,2020-03-15,2020-W99,9,s,u
Atlantis,Daily hospital occupancy,2020-03-03,2020-W10,1,s,u
Austria,,2020-03-02,2020-W10,7,s,u
Austria,Other,2020-03-04,2020-W10,7,s,u
""",
    "dim_date": """\
date_key,date,year,month,day,day_name,day_of_year,week_of_month,week_of_year,month_name,ym,yw
20200101,2020-01-01,2020,1,1,Wednesday,1,1,1,January,202001,202001
20200302,2020-03-02,2020,3,2,Monday,62,1,10,March,202003,202010
20200308,2020-03-08,2020,3,8,Sunday,68,2,10,March,202003,202010
20200309,2020-03-09,2020,3,9,Monday,69,2,11,March,202003,202011
""",
    "testing": """\
country,country_code,year_week,new_cases,tests_done,population,testing_rate,positivity_rate,source
Austria,AUT,2020-W10,5,50,101,1.5,0.1,survey
Belgium,BEL,2020-W1,6,60,201,1.6,0.2,survey
Atlantis,ATL,2020-W11,1,2,3,0.5,0.2,
""",
    "population_by_age": (
        "indic_de,geo\\time\t2018 \t2019 \n"
        "PC_Y0_14,AT\t14.4 \t14.5 \n"
        "PC_Y15_24,AT\t10.0 \t10.5 \n"
        "PC_Y25_49,AT\t34.0 \t34.5 \n"
        "PC_Y0_14,BE\t17.0 \t16.9 p\n"
        "PC_Y80_MAX,BE\t5.0 \t: \n"
        "PC_Y0_14,XX\t1.0 \t2.0 \n"
        "PC_Y0_14\t1.0 \t2.0 \n"
    ),
}
