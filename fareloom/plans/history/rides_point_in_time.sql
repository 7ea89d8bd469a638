-- Ride facts with the versions valid at the car's arrival.
SELECT r.ride_id, r.car_plate_num, r.ride_arrival_dt, r.price_amt, car.model_name,
       car.deleted_flag AS car_deleted_flag, booked.driver_license_num,
       driver.card_num AS driver_card, client.card_num AS client_card
FROM fact_rides r
LEFT JOIN dim_drivers booked ON booked.personnel_num = r.driver_pers_num
LEFT JOIN dim_cars car
    ON car.plate_num = r.car_plate_num
   AND r.ride_arrival_dt BETWEEN car.start_dt AND coalesce(car.end_dt, 'infinity')
LEFT JOIN dim_drivers driver
    ON driver.driver_license_num = booked.driver_license_num
   AND r.ride_arrival_dt BETWEEN driver.start_dt AND coalesce(driver.end_dt, 'infinity')
LEFT JOIN dim_clients client
    ON client.phone_num = r.client_phone_num
   AND r.ride_arrival_dt BETWEEN client.start_dt AND coalesce(client.end_dt, 'infinity')
